SELECT device_id, first_date, dates, country FROM devices
