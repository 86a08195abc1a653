-- Discount, six-instalment and instant-payment prices of every product.
SELECT id AS product_id, price, compare_price,
       CASE WHEN compare_price IS NOT NULL AND compare_price <> 0 AND compare_price > price
            THEN CAST(round((compare_price - price) * 100 / compare_price, 0) AS INTEGER) END AS discount_percent,
       CASE WHEN price >= 30.00 THEN CAST(round(price / 6, 2) AS DECIMAL(10,2)) END AS installment_price,
       CASE WHEN price > 0 THEN CAST(round(price * 0.98, 2) AS DECIMAL(10,2)) END AS pix_price
FROM shop_products
