FROM store
UNION ALL
FROM loaded_documents ANTI JOIN store USING (_id)
