-- uses: ranked_returns
SELECT fund_name, count(*)::INT AS month_count, avg(rate_of_return) AS mean_return,
       stddev_samp(rate_of_return) AS volatility,
       CASE WHEN count(DISTINCT peer_return) > 1
            THEN covar_pop(rate_of_return, peer_return) / var_pop(peer_return) END AS beta,
       mean_return - beta * avg(peer_return) AS alpha,
       stddev_samp(rate_of_return - peer_return) AS tracking_error
FROM ranked_returns
GROUP BY fund_name
HAVING count(*) >= 6
