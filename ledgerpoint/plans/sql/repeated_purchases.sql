-- Purchase ids seen on more than one row, with their copy count.
SELECT trans_id, count(*) AS copies, min(cust_id) AS cust_id, min(total) AS total
FROM purchases GROUP BY trans_id HAVING count(*) > 1
