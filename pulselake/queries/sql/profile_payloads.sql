-- uses: message_documents
SELECT * EXCLUDE (seconds),
    CASE WHEN seconds >= 0 AND seconds < 253402300800 THEN make_timestamp(round(seconds * 1e6)::BIGINT) END AS updated,
    CASE
        WHEN regexp_full_match(dob, '\d\d/\d\d/\d{4}') THEN try_strptime(dob, '%m/%d/%Y')::DATE
        WHEN regexp_full_match(dob, '\d{4}-\d\d-\d\d') THEN try_cast(dob AS DATE)
    END AS born,
    coalesce(user_id, seconds) IS NOT NULL
        OR coalesce(update_type, dob, sex, gender, first_name, last_name) IS NOT NULL
        OR coalesce(json_type(doc, '$.address') = 'OBJECT', false) AS readable
FROM (
    SELECT *,
        if(json_type(doc, '$.user_id') LIKE '%BIGINT', try_cast(doc ->> 'user_id' AS BIGINT), NULL) AS user_id,
        try_cast((doc -> 'timestamp')::VARCHAR AS DOUBLE) AS seconds,
        doc ->> 'update_type' AS update_type,
        doc ->> 'dob' AS dob,
        doc ->> 'sex' AS sex,
        doc ->> 'gender' AS gender,
        doc ->> 'first_name' AS first_name,
        doc ->> 'last_name' AS last_name,
        doc ->> '$.address.street_address' AS street_address,
        doc ->> '$.address.city' AS city,
        doc ->> '$.address.state' AS state,
        if(json_type(doc, '$.address.zip') LIKE '%BIGINT', try_cast(doc ->> '$.address.zip' AS INT), NULL) AS zip
    FROM message_documents
    WHERE topic = 'user_info'
)
