SELECT count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND var_pop(profit) > 0 AND var_pop(mean_vote) > 0
            THEN corr(profit, mean_vote) END AS corr_profit_vote,
       CASE WHEN count(*) >= 2 AND var_pop(budget) > 0 AND var_pop(mean_vote) > 0
            THEN corr(budget, mean_vote) END AS corr_budget_vote,
       CASE WHEN count(*) >= 2 AND var_pop(profit) > 0 AND var_pop(budget) > 0
            THEN corr(profit, budget) END AS corr_profit_budget,
       avg(profit) AS avg_profit
FROM profit_rows
