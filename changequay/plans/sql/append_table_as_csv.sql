SELECT layout, id, nullif(regexp_replace(name, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS name,
       nullif(if(layout = 'plain', regexp_replace(tier, '^[\x00- ]+|[\x00- ]+$', '', 'g'), tier), '') AS tier,
       balance, active
FROM (SELECT *, unnest(['plain', 'by_tier']) AS layout FROM account_extract)
