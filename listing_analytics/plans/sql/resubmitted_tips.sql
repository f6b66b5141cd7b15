-- needs: tips
SELECT user_id, business_id, text, date, count(*) AS copies,
       min({'f': src_file, 'l': src_line}).f AS first_src_file, min({'f': src_file, 'l': src_line}).l AS first_src_line
FROM tips GROUP BY user_id, business_id, text, date HAVING count(*) >= 2
