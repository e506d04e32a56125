WITH latest AS (
    SELECT * FROM ${valid_replies}
    WHERE call_no IN (1, 2, 3)
    QUALIFY row_number() OVER (PARTITION BY code, report_date, call_no ORDER BY fetched_at DESC, fetch_id DESC) = 1
), cells AS (
    SELECT code, report_date, call_no, unnest(indicators) AS name, unnest(vals) AS written FROM latest
), numbers AS (
    SELECT *, CASE WHEN regexp_full_match(written, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(written AS DOUBLE)) THEN try_cast(written AS DOUBLE) END AS number
    FROM cells
)
SELECT code, report_date,
       max(written) FILTER (name = 'FINANSTATETYPE') AS cb_type,
       max(number) FILTER (name = 'BPS') AS bps,
       max(number) FILTER (name = 'EXTRAORDINARY') AS no_recur_items,
       max(number) FILTER (name = 'CAPEXR') AS cap_expend_ttm,
       max(number) FILTER (name = 'DA') AS depre_amort,
       max(number) FILTER (name = 'FCFF') AS fcff,
       max(number) FILTER (name = 'EBITDRIVE') AS ebitdrive,
       max(number) FILTER (name = 'DIVCASHPSBFTAX') AS dividend_before_tax,
       max(number) FILTER (name = 'CURRENTTATIO') AS current_ratio,
       max(number) FILTER (name = 'BALANCESTATEMENT_74') AS total_assets,
       max(number) FILTER (name = 'TBALANCESTATEMENT_128') AS liability,
       max(number) FILTER (name = 'BALANCESTATEMENT') AS equity,
       max(number) FILTER (name = 'BALANCESTATEMENT_9') AS cash_equivalents,
       max(number) FILTER (name = 'BALANCESTATEMENT_25') AS current_assets,
       max(number) FILTER (name = 'BALANCESTATEMENT_93') AS current_liabilities,
       max(number) FILTER (name = 'BALANCESTATEMENT_103') AS long_liabilities,
       max(number) FILTER (name = 'INCOMESTATEMENTQ_89') AS rd_cost_sgl,
       max(number) FILTER (name = 'TOTALSHARE') AS total_share,
       max(number) FILTER (name = 'INCOMESTATEMENTQ_20') AS int_exp_sgl,
       max(number) FILTER (name = 'TBALANCESTATEMENT_132') AS r_e,
       max(number) FILTER (name = 'EPSTTM') AS eps_ttm,
       max(number) FILTER (name = 'ROETTM') / 100 AS roe_ttm,
       max(number) FILTER (name = 'NITTM') AS ni_ttm,
       max(number) FILTER (name = 'EBITTTM') AS ebit_ttm,
       max(number) FILTER (name = 'GRTTM') AS gr_ttm,
       max(number) FILTER (name = 'ROATTM') / 100 AS roa_ttm,
       max(number) FILTER (name = 'GPMARGINTTM') / 100 AS gross_margin_ttm,
       max(number) FILTER (name = 'ORTTM') AS op_revenue_ttm,
       max(number) FILTER (name = 'OPERATEEXPENSETTM') AS sale_cost_ttm,
       max(number) FILTER (name = 'ADMINEXPENSETTM') AS manage_cost_ttm,
       max(number) FILTER (name = 'FINAEXPENSETTM') AS fin_cost_ttm,
       max(number) FILTER (name = 'TAXTTM') AS income_tax_ttm,
       max(number) FILTER (name = 'OPTTM') AS operating_profit_ttm,
       max(number) FILTER (name = 'EBTTTM') AS profit_total_ttm,
       max(number) FILTER (name = 'CFOTTM') AS cfo_ttm,
       max(number) FILTER (name = 'CFITTM') AS cfi_ttm,
       max(number) FILTER (name = 'PETTM') AS pe_ttm
FROM numbers
GROUP BY code, report_date
HAVING count(DISTINCT call_no) = 3
