-- Student's 0.975 quantile for up to 300 degrees of freedom, by bisecting a Simpson integral.
-- With t = sqrt(dof) * tan(a), the density of the angle a is proportional to cos(a) ^ (dof - 1).
WITH RECURSIVE search(dof, halvings, low, high) AS (
    SELECT dof, 0, 0::DOUBLE, pi() / 2 FROM range(1, 301) AS degrees(dof)
    UNION ALL
    SELECT dof, halvings + 1, if(mass < 0.475, middle, low), if(mass < 0.475, high, middle)
    FROM (
        SELECT
            *,
            exp(lgamma((dof + 1) / 2) - lgamma(dof / 2)) / sqrt(pi()) * middle / 1200 * list_sum([
                CASE WHEN k IN (0, 400) THEN 1 WHEN k % 2 = 1 THEN 4 ELSE 2 END
                    * pow(cos(middle * k / 400), dof - 1)
                FOR k IN range(401)
            ]) AS mass
        FROM (SELECT *, (low + high) / 2 AS middle FROM search WHERE halvings < 44)
    )
)
SELECT dof, sqrt(dof) * tan(low) AS t FROM search WHERE halvings = 44
