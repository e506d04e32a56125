-- Every item of every usable download at every position of its date axis.
WITH items AS (
    SELECT fetch_id, fetched_at, code, is_current, quarterly['Fiscal Year'] AS months,
           unnest(map_keys(quarterly)) AS name, unnest(map_values(quarterly)) AS texts
    FROM ${parsed_documents} WHERE status = 'usable'
), cells AS (
    SELECT fetch_id, fetched_at, code, is_current, trim(name, ' ') AS item, (place - 1)::INT AS pos,
           months[place] AS fiscal_month, texts[place] AS raw_value
    FROM (SELECT *, unnest(range(1, len(months) + 1)) AS place FROM items)
    WHERE name NOT IN ('Fiscal Year', 'Preliminary')
)
SELECT *, CASE WHEN regexp_full_match(raw_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(raw_value AS DOUBLE)) THEN try_cast(raw_value AS DOUBLE) END AS number
FROM cells
