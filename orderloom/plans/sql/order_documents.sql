FROM offered_documents
