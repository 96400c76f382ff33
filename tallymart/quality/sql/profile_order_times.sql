SELECT count(*) AS total_orders,
       count(*) FILTER (approval < purchase) AS approval_before_purchase,
       count(*) FILTER (carrier < approval) AS carrier_before_approval,
       count(*) FILTER (delivery < carrier) AS delivery_before_carrier,
       count(*) FILTER (delivery < purchase) AS delivery_before_purchase,
       count(*) FILTER (coalesce(carrier, delivery) IS NULL AND lower(trim(status, ' ')) = 'canceled')
           AS canceled_without_delivery
FROM raw_orders AS o(id, customer, status, purchase, approval, carrier, delivery, estimate)
