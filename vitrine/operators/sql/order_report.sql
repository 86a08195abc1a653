-- Labelled order export with guest fallback and pt-BR date, time and money text.
SELECT o.id AS order_id,
       CASE o.status WHEN 'pending' THEN 'Pendente' WHEN 'processing' THEN 'Processando' WHEN 'shipped' THEN 'Enviado'
                     WHEN 'delivered' THEN 'Entregue' WHEN 'cancelled' THEN 'Cancelado' ELSE o.status END AS status_label,
       CASE o.payment_status WHEN 'pending' THEN 'Pendente' WHEN 'paid' THEN 'Pago' WHEN 'failed' THEN 'Falhou'
                             WHEN 'refunded' THEN 'Reembolsado' ELSE o.payment_status END AS payment_label,
       CASE WHEN u.name IS NULL OR u.name = '' THEN 'Cliente Visitante' ELSE u.name END AS customer,
       CASE WHEN o.payment_method IS NULL OR o.payment_method = '' THEN NULL ELSE upper(o.payment_method) END AS payment_method_label,
       strftime(o.created_at, '%d/%m/%Y') AS created_date, strftime(o.created_at, '%H:%M') AS created_time,
       'R$ ' || replace(CAST(o.total AS VARCHAR), '.', ',') AS total_text
FROM shop_orders o LEFT JOIN shop_users u ON u.id = o.user_id
