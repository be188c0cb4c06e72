-- What json_type calls a number.
'BIGINT', 'UBIGINT', 'DOUBLE'
