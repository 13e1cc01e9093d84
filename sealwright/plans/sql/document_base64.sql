SELECT doc_id, to_base64(encode(text)) AS encoded FROM documents
