-- Once the stream is used up, it equals the batch trend.
SELECT * FROM dash_delinquency_trend
