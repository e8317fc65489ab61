WITH payments AS (SELECT * FROM versions WHERE tableName = 'payments' AND __op = 'c'),
accounts AS (
    SELECT * FROM versions WHERE tableName = 'accounts'
    QUALIFY __lsn = max(__lsn) OVER (PARTITION BY id, __source_ts_ms)
)
SELECT p.id, p.__source_ts_ms, p.__lsn, p.account_id, p.amount_cents,
       CASE WHEN a.is_delete THEN 'deleted' WHEN NOT a.is_delete THEN 'version'
            WHEN e.id IS NOT NULL THEN 'extract' ELSE 'none' END AS matched,
       CASE matched WHEN 'version' THEN a.tier WHEN 'extract' THEN e.tier END AS tier,
       CASE matched WHEN 'version' THEN a.balance WHEN 'extract' THEN e.balance END AS balance
FROM payments AS p
ASOF LEFT JOIN accounts AS a ON a.id = p.account_id AND p.__source_ts_ms >= a.__source_ts_ms
LEFT JOIN account_extract AS e ON e.id = p.account_id
