-- Platform users as loaded for {bizdate}.
SELECT DATE '{bizdate}' AS _pt, '' AS pur_id, id AS user_id, coalesce(name, '') AS user_name, coalesce(user_code, '') AS user_code,
       coalesce(org_name, '') AS org_name, CAST(coalesce(is_deleted, 1) AS BIGINT) AS is_deleted,
       coalesce(date_trunc('second', modify_time), DATE '{bizdate}' + INTERVAL 1 DAY) AS modify_time,
       DATE '{bizdate}' + INTERVAL 1 DAY AS create_time
FROM sys_user
