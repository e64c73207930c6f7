SELECT _id AS user_id, created_at AS created_at_user, phone, form.* EXCLUDE (contact)
FROM shop_users
LEFT JOIN {{first_promo_touch}} AS form
    ON contact = phone[-9:]
    AND abs(epoch(timezone('Asia/Dubai', timezone('UTC', created_at)) - submitted_at)) <= 86400
