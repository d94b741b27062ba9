SELECT batch_timestamp, customer_id, customer_name, email, country, signup_date, preferred_language FROM batch_customers
