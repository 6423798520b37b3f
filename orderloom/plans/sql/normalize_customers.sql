FROM normal_customers
