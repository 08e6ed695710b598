SELECT
    *,
    rank() OVER (PARTITION BY territory_id ORDER BY round(mean_rate, 9) DESC) AS territory_rank,
    rank() OVER (ORDER BY round(mean_rate, 9) DESC) AS overall_rank
FROM (
    SELECT territory_id, province, count(*) AS quarters, avg(unemployment_rate) AS mean_rate
    FROM (${current_rates})
    GROUP BY ALL
)
