-- uses: positions, day_prices
SELECT *, (mv_end - mv_start + realised_pl) / nullif(mv_start, 0) AS rate_of_return
FROM (SELECT fund_name, report_year, report_month, count(*) AS positions,
             sum(quantity * opening.price) AS mv_start, sum(quantity * closing.price) AS mv_end,
             sum(coalesce(realised_pl, 0)) AS realised_pl
      FROM positions AS p
      ASOF JOIN day_prices AS opening ON p.instrument_id = opening.instrument_id AND month_start > opening.price_date
      ASOF JOIN day_prices AS closing
             ON p.instrument_id = closing.instrument_id AND last_day(month_start) >= closing.price_date
      WHERE quantity IS NOT NULL
      GROUP BY ALL)
