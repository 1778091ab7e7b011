-- Cumulative incidence of cure and of charge-off over the length of delinquency episodes.
WITH spells AS (
    SELECT episode_no > 1 AS is_relapse, outcome, coalesce((
        SELECT 1 + date_diff('month', start_month, min(statement_month))
        FROM latest_statements s
        WHERE s.account_id = e.account_id AND days_past_due > 180
            AND statement_month BETWEEN start_month AND end_month
    ), month_count)::INT AS months_past_due
    FROM delinquency_episodes e
),
steps AS (
    SELECT is_relapse, months_past_due,
        (sum(count(*)) OVER (PARTITION BY is_relapse ORDER BY months_past_due DESC))::BIGINT
            AS at_risk,
        at_risk - count(*) FILTER (outcome != 'cured') AS followed,
        count(*) FILTER (outcome = 'cured') AS cured,
        count(*) FILTER (outcome = 'charged_off') AS charged_off
    FROM spells
    GROUP BY is_relapse, months_past_due
),
chances AS (
    SELECT *, charged_off / at_risk AS charging_off,
        (1 - charging_off) * cured / greatest(followed, 1) AS curing
    FROM steps
),
weighted AS (
    SELECT *, coalesce((
        SELECT product(1 - charging_off - curing) FROM chances earlier
        WHERE earlier.is_relapse = s.is_relapse AND earlier.months_past_due < s.months_past_due
    ), 1) AS unresolved
    FROM chances s
)
SELECT * EXCLUDE (charging_off, curing, unresolved),
    sum(unresolved * curing) OVER w AS cumulative_cure_rate,
    sum(unresolved * charging_off) OVER w AS cumulative_charge_off_rate
FROM weighted
WINDOW w AS (PARTITION BY is_relapse ORDER BY months_past_due)
