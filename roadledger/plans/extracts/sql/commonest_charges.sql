SELECT charge, count(*) AS charge_rows, rank() OVER (ORDER BY count(*) DESC) AS charge_rank
FROM charges
WHERE charge IS NOT NULL
GROUP BY charge
QUALIFY charge_rank <= 10
