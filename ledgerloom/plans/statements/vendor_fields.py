"""Mappings from vendor field names to table columns."""

QUARTER_KEY = ["code", "report_date"]

# The indicator vendor's mnemonics, grouped by the API call that returns them.
INDICATOR_CALLS = {
    1: {
        "BPS": "bps",
        "EXTRAORDINARY": "no_recur_items",
        "CAPEXR": "cap_expend_ttm",
        "DA": "depre_amort",
        "FCFF": "fcff",
        "EBITDRIVE": "ebitdrive",
        "DIVCASHPSBFTAX": "dividend_before_tax",
        "CURRENTTATIO": "current_ratio",
        "BALANCESTATEMENT_74": "total_assets",
        "TBALANCESTATEMENT_128": "liability",
        "BALANCESTATEMENT": "equity",
        "BALANCESTATEMENT_9": "cash_equivalents",
        "BALANCESTATEMENT_25": "current_assets",
        "BALANCESTATEMENT_93": "current_liabilities",
        "BALANCESTATEMENT_103": "long_liabilities",
        "INCOMESTATEMENTQ_89": "rd_cost_sgl",
        "FINANSTATETYPE": "cb_type",
        "TOTALSHARE": "total_share",
        "INCOMESTATEMENTQ_20": "int_exp_sgl",
        "TBALANCESTATEMENT_132": "r_e",
    },
    2: {
        "EPSTTM": "eps_ttm",
        "ROETTM": "roe_ttm",
        "NITTM": "ni_ttm",
        "EBITTTM": "ebit_ttm",
        "GRTTM": "gr_ttm",
        "ROATTM": "roa_ttm",
        "GPMARGINTTM": "gross_margin_ttm",
        "ORTTM": "op_revenue_ttm",
        "OPERATEEXPENSETTM": "sale_cost_ttm",
        "ADMINEXPENSETTM": "manage_cost_ttm",
        "FINAEXPENSETTM": "fin_cost_ttm",
        "TAXTTM": "income_tax_ttm",
        "OPTTM": "operating_profit_ttm",
        "EBTTTM": "profit_total_ttm",
    },
    3: {"CFOTTM": "cfo_ttm", "CFITTM": "cfi_ttm", "PETTM": "pe_ttm"},
}

# The statement vendor's required items.
STATEMENT_ITEMS = {
    "Altman Z-Score": "z_score",
    "Piotroski F-Score": "f_score",
    "Beneish M-Score": "m_score",
    "Tangible Book per Share": "tangible_book_value",
    "Peter Lynch Fair Value": "peter_lynch_value",
    "Net Current Asset Value": "nca_value",
    "Earnings Power Value (EPV)": "epv_value",
    "Property, Plant and Equipment": "p_p_e",
    "Common Stock": "common_s",
    "Preferred Stock": "preferred_s",
    "Additional Paid-In Capital": "a_p_i_c",
    "Treasury Stock": "treasury_s",
    "Quick Ratio": "quick_ratio",
    "Days Payable": "days_p",
    "Days Sales Outstanding": "days_s",
    "Days Inventory": "days_inv",
    "Cash Conversion Cycle": "days_cash_conversion",
    "Asset Turnover": "asset_turnover",
    "Operating Margin %": "operating_margin",
    "Interest Coverage": "int_coverage",
}

# The statement vendor's placeholders for missing numeric values.
PLACEHOLDERS = ("-", "N/A", "No Debt")

# Columns whose raw values are text or need unit conversion.
TEXT_COLUMNS = ("cb_type",)
PERCENT_COLUMNS = ("roe_ttm", "roa_ttm", "gross_margin_ttm", "operating_margin")
MILLIONS_COLUMNS = ("p_p_e", "common_s", "preferred_s", "a_p_i_c", "treasury_s")

INDICATOR_COLUMNS = (
    *TEXT_COLUMNS,
    *(
        column
        for fields in INDICATOR_CALLS.values()
        for column in fields.values()
        if column not in TEXT_COLUMNS
    ),
)
STATEMENT_COLUMNS = tuple(STATEMENT_ITEMS.values())
