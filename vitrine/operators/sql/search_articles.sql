-- Documents whose lower-cased text contains 'data' literally.
SELECT doc_id FROM documents WHERE contains(lower(text), 'data')
