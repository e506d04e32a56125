SELECT fetch_id, code, status,
       CASE WHEN status = 'usable'
            THEN cardinality(quarterly) - 1 - map_contains(quarterly, 'Preliminary')::INT END::INT AS item_count,
       CASE WHEN status = 'usable' THEN coalesce(len(quarterly['Fiscal Year']), 0) END::INT AS quarter_count,
       is_current
FROM ${parsed_documents}
