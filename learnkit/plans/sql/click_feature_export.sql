SELECT id, source, click, C1_idx, banner_pos_idx, site_id_idx, site_domain_idx, site_category_idx, app_id_idx, app_domain_idx,
       app_category_idx, device_id_idx, device_model_idx, device_type_idx, device_conn_type_idx, C14_idx, C15_idx, C16_idx,
       C17_idx, C18_idx, C19_idx, C20_idx, C21_idx, hour_of_day_idx, day_of_week_idx
FROM ({click_export_rows})
