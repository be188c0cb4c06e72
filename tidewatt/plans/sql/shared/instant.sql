-- The UTC instant that the text t names, or null.
CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d(:[0-5]\d(\.\d+)?)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
     THEN try_cast(regexp_replace(t, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
          - to_minutes(CASE WHEN t[-6] IN ('+', '-')
                            THEN (t[-6] || '1')::INT * (t[-5:-4]::INT * 60 + t[-2:]::INT)
                            ELSE 0 END)
END
