SELECT * FROM ${quarterly_indicators}
