SELECT DISTINCT form.contact[-9:] AS contact, form.contact AS contact_full, * EXCLUDE (contact)
FROM promo_forms AS form
WHERE submitted_at = (
    SELECT min(submitted_at) FROM promo_forms AS other WHERE other.contact[-9:] = form.contact[-9:]
)
