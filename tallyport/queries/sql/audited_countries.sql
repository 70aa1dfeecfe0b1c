SELECT unnest(['AR', 'CL', 'CO', 'MX', 'PE']) AS country
