SELECT code, item, pos, fiscal_month, raw_value FROM ${document_cells} WHERE is_current
