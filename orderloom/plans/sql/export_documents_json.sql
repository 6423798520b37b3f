FROM store
