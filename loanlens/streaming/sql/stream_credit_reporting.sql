-- Once the streams are used up, the table equals a full build.
SELECT * FROM credit_reporting_monthly
