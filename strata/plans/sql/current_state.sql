-- Latest change per id of {table} among extract days up to {bizdate}.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY modify_time DESC) AS rn
    FROM (SELECT DISTINCT * FROM {table} WHERE pt <= DATE '{bizdate}')
) WHERE rn = 1
