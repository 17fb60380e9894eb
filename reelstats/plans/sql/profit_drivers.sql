SELECT term, coefficient FROM (
    SELECT avg(profit) - b1 * avg_b - b2 * avg_v AS intercept, b1 AS budget, b2 AS mean_vote
    FROM (
        SELECT avg(profit) AS profit, avg_b, avg_v,
               (cov_bp * var_v - cov_vp * cov_bv) / (var_b * var_v - cov_bv * cov_bv) AS b1,
               (cov_vp * var_b - cov_bp * cov_bv) / (var_b * var_v - cov_bv * cov_bv) AS b2
        FROM (
            SELECT avg(profit) AS profit, avg(budget) AS avg_b, avg(mean_vote) AS avg_v,
                   var_pop(budget) AS var_b, var_pop(mean_vote) AS var_v,
                   covar_pop(budget, mean_vote) AS cov_bv,
                   covar_pop(budget, profit) AS cov_bp, covar_pop(mean_vote, profit) AS cov_vp
            FROM profit_rows
        ) s
        GROUP BY avg_b, avg_v, cov_bp, var_v, cov_vp, cov_bv, var_b
    ) c
    GROUP BY b1, b2, avg_b, avg_v
) UNPIVOT (coefficient FOR term IN (intercept, budget, mean_vote))
