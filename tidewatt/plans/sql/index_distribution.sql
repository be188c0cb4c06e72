SELECT index, count(*) AS row_count
FROM $trailing_range
WHERE index IS NOT NULL
GROUP BY index
ORDER BY row_count DESC, index
