SELECT max(C1_idx) AS max_C1, max(banner_pos_idx) AS max_banner_pos, max(site_id_idx) AS max_site_id,
       max(site_domain_idx) AS max_site_domain, max(site_category_idx) AS max_site_category, max(app_id_idx) AS max_app_id,
       max(app_domain_idx) AS max_app_domain, max(app_category_idx) AS max_app_category, max(device_id_idx) AS max_device_id,
       max(device_model_idx) AS max_device_model, max(device_type_idx) AS max_device_type,
       max(device_conn_type_idx) AS max_device_conn_type, max(C14_idx) AS max_C14, max(C15_idx) AS max_C15,
       max(C16_idx) AS max_C16, max(C17_idx) AS max_C17, max(C18_idx) AS max_C18, max(C19_idx) AS max_C19,
       max(C20_idx) AS max_C20, max(C21_idx) AS max_C21, max(hour_of_day_idx) AS max_hour_of_day,
       max(day_of_week_idx) AS max_day_of_week
FROM ({click_export_rows})
