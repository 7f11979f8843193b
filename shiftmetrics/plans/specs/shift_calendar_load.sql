SELECT DISTINCT nombre, first_hour AS hora_inicio_num, stated_end AS hora_fin_num, end_hour AS hora_fin_num_ajustada
FROM shift_records
