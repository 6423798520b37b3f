SELECT _id, "order", customer FROM offered_documents
