SELECT
    form.contact[-9:] AS contact,
    form.contact AS contact_full,
    promoter, your_area, your_squad,
    min(submitted_at) AS submitted_at,
    count(*) AS forms
FROM promo_forms AS form
WHERE form.contact IS NOT NULL AND form.submitted_at IS NOT NULL
GROUP BY ALL
