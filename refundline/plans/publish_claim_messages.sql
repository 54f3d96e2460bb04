WITH c AS (SELECT DISTINCT ON (received_dt, received_id) received_dt, received_id, internal_claim_num FROM claim WHERE claim_loctn_cd = '000'),
n AS (SELECT *, row_number() OVER (ORDER BY received_id, received_dt) - 1 AS k FROM c)
SELECT CAST(k // 10 AS BIGINT) AS batch_no, CAST(k % 10 AS INTEGER) AS entry_id, received_dt, received_id,
       to_json(struct_pack(received_id := received_id, received_dt := strftime(received_dt, '%Y-%m-%d'), internal_claim_num := internal_claim_num)) AS body
FROM n
