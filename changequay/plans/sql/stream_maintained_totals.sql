SELECT message ->> 'currency' AS currency, message ->> 'stage' AS stage, count(*) AS n_payments,
       coalesce(sum(amount_cents), 0)::BIGINT AS total_cents
FROM last_versions
WHERE tableName = 'payments' AND NOT is_delete
GROUP BY ALL
