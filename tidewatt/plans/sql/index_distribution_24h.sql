SELECT *, row_number() OVER (ORDER BY row_count DESC, index) AS position FROM $index_distribution
