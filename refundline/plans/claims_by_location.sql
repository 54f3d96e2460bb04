SELECT claim_loctn_cd,
       count(DISTINCT (received_dt, received_id)) AS claims,
       count(*) AS rows,
       count(*) - count(DISTINCT (received_dt, received_id)) AS repeated_rows
FROM claim GROUP BY claim_loctn_cd
