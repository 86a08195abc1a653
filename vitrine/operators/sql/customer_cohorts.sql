-- Customers of each first-purchase month who buy in that and later months.
WITH paid AS (SELECT user_id, total, date_trunc('month', timezone('UTC', created_at)) AS month FROM shop_orders
              WHERE payment_status = 'paid' AND user_id IS NOT NULL AND created_at IS NOT NULL),
 firsts AS (SELECT user_id, min(month) AS cohort FROM paid GROUP BY 1),
 sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT strftime(cohort, '%Y-%m') AS cohort, datediff('month', cohort, month)::INTEGER AS months_after, any_value(cohort_size) AS cohort_size,
       count(DISTINCT user_id) AS customers, count(*) AS orders, sum(total)::DECIMAL(20,2) AS revenue
FROM paid JOIN firsts USING (user_id) JOIN sizes USING (cohort) GROUP BY cohort, month
