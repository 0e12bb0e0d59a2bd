-- uses: rates_history_upsert
-- The amount is worked out in whole cents times 10^8, so that it is rounded exactly once.
WITH quotes AS (
    FROM rates_history_upsert
    WHERE table_id IN ('A', 'B') AND currency_code <> 'PLN'
    QUALIFY table_id = min(table_id) OVER (PARTITION BY currency_code, valid_from)
), priced AS (
    SELECT objid, currency, amount, valid_from,
           (amount::DECIMAL(38, 2) * 100)::HUGEINT
               * (currency_rate::DECIMAL(38, 8) * 100000000)::HUGEINT AS scaled,
           conv_factor::HUGEINT * 100000000 AS divisor
    FROM payment_items ASOF LEFT JOIN quotes
        ON currency = currency_code AND check_date >= valid_from
)
SELECT objid, currency, amount, valid_from AS rate_date,
       if(currency = 'PLN', amount,
          (sign(scaled) * ((2 * abs(scaled) + divisor) // (2 * divisor)))::DECIMAL(30, 0) * 0.01
       )::DECIMAL(28, 2) AS amount_pln
FROM priced
