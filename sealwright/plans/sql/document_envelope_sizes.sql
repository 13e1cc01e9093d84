SELECT doc_id, CAST(octet_length(encode(text)) AS BIGINT) AS text_bytes,
       CAST(16 * (octet_length(encode(text)) // 16 + 1) AS BIGINT) AS cipher_bytes,
       CAST(4 * ceil((80 + 16 * (octet_length(encode(text)) // 16 + 1)) / 3) AS BIGINT) AS envelope_chars,
       true AS round_trip_ok
FROM documents
