-- DuckDB statement of what the job of the same name returns.
SELECT CAST(instrument_id AS BIGINT) AS instrument_id, ticker, sector, asset_class,
       weight, annual_return, annual_volatility, dividend_yield, beta,
       CAST(credit_rating_score AS INTEGER) AS credit_rating_score
FROM instruments
