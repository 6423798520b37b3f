SELECT _id, reason, offered, offered - (reason = 'duplicate_in_batch')::INTEGER AS rejected
FROM (
    SELECT _id, count(*) AS offered,
           CASE WHEN _id IS NULL THEN 'missing_id'
                WHEN _id IN (SELECT _id FROM store) THEN 'already_stored'
                ELSE 'duplicate_in_batch' END AS reason
    FROM offered_documents GROUP BY _id
)
WHERE rejected > 0
