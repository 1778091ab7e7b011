-- The versions that hold on each extract date against those on the date before.
WITH steps AS (
    SELECT extract_date, lag(extract_date) OVER (ORDER BY extract_date) AS date_before
    FROM (SELECT DISTINCT extract_date FROM raw_borrower_extracts)
    QUALIFY date_before IS NOT NULL
),
earlier AS (
    SELECT extract_date, borrower_id, credit_score_band AS from_band, true AS was_there
    FROM steps JOIN borrower_profile_history
        ON valid_from <= date_before AND (is_current OR date_before < valid_to)
),
later AS (
    SELECT extract_date, borrower_id, credit_score_band AS to_band, true AS is_there
    FROM steps JOIN borrower_profile_history
        ON valid_from <= extract_date AND (is_current OR extract_date < valid_to)
),
moves AS (
    SELECT extract_date, if(was_there, if(is_there, 'stayed', 'left'), 'entered') AS presence,
        from_band, to_band, count(*) AS borrower_count
    FROM earlier FULL JOIN later USING (extract_date, borrower_id)
    GROUP BY ALL
)
SELECT *,
    borrower_count / sum(borrower_count) OVER (PARTITION BY extract_date, presence, from_band)
        AS share
FROM moves
