-- Every payment once, under the target's ids.
WITH payments AS (
    SELECT DISTINCT ledger.*, login
    FROM ledger JOIN subscribers USING (uid) JOIN dictionaries t ON t.kind = 'pay_type' AND t.code = type_code
    WHERE type_code NOT IN (1, 2, 9, 20, 21, 22) AND amount != 0
)
SELECT 'migrate: ' || pay_id AS ext_id, coalesce(t.target_uid, 0) AS target_uid,
    coalesce(target_bill_id, 0) AS target_bill_id, t.target_uid IS NOT NULL AS matched, amount, paid_at
FROM payments LEFT JOIN target_users t USING (login)
