-- Three shipping options per quote request with an 8-digit CEP.
WITH req AS (SELECT DISTINCT ON (event_id) event_id, regexp_replace(cep, '[^0-9]', '', 'g') AS d
             FROM cart_events WHERE action = 'quote_shipping'),
     ok AS (SELECT * FROM req WHERE length(d) = 8),
     rates(first_digits, option, price, min_days, max_days) AS (VALUES
       ('012', 'PAC', 12.90, 5, 8), ('012', 'SEDEX', 22.90, 2, 4),
       ('34', 'PAC', 18.90, 7, 12), ('34', 'SEDEX', 28.90, 4, 6),
       ('5', 'PAC', 15.90, 6, 10), ('5', 'SEDEX', 25.90, 3, 5),
       ('6789', 'PAC', 22.90, 10, 15), ('6789', 'SEDEX', 35.90, 5, 8),
       ('0123456789', 'Retirada', 0.00, NULL, NULL))
SELECT ok.event_id, ok.d AS cep_digits, r.option, CAST(r.price AS DECIMAL(10,2)) AS price,
       CAST(r.min_days AS INTEGER) AS min_days, CAST(r.max_days AS INTEGER) AS max_days
FROM ok JOIN rates r ON contains(r.first_digits, substring(ok.d, 1, 1))
