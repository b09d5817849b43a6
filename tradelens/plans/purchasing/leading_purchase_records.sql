SELECT document_id, record_index,
       if(json_type(records[record_index + 1]) IN ('ARRAY', 'OBJECT'), records[record_index + 1], NULL)::VARCHAR
           AS record_json
FROM (SELECT *, unnest([0, 1]) AS record_index FROM parsed_documents)
