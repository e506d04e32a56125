SELECT DISTINCT * FROM indicator_vectors
WHERE error_code = 0 AND len(indicators) > 0 AND len(indicators) = len(vals)
