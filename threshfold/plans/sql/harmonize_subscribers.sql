WITH {{billing}}
SELECT subscriber_id, coalesce(tenure, 0) AS tenure_months, monthly_charges, total_charges, senior_citizen,
       contract AS contract_type, internet_service, payment_method, gender, partner, dependents, phone_service,
       paperless_billing, if(lower(churn) IN ('yes', 'true', '1'), 1, 0) AS churned
FROM billing
