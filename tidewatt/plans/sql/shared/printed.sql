-- The timestamp t as the status line prints it.
coalesce(replace(strftime(t, '%Y-%m-%d %H:%M:%S.%f+00:00'), '.000000', ''), 'NaT')
