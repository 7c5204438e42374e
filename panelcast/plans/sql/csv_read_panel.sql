WITH gathered AS (
    SELECT file_name, line_no,
        list(text ORDER BY field_no) AS t, list(number ORDER BY field_no) AS v
    FROM {loaded_fields}
    GROUP BY file_name, line_no
)
SELECT file_name, line_no, t[1] AS trade_date, t[2] AS entity_id,
    v[3] AS t0_return, v[4] AS t1_return,
    v[5] AS global_all, v[6] AS global_head, v[7] AS global_body,
    v[8] AS global_all_sg90, v[9] AS global_head_sg90, v[10] AS global_body_sg90,
    v[11] AS global_all_sg365, v[12] AS global_head_sg365, v[13] AS global_body_sg365,
    v[14] AS group_a_all, v[15] AS group_a_head, v[16] AS group_a_body,
    v[17] AS group_a_all_sg90, v[18] AS group_a_head_sg90, v[19] AS group_a_body_sg90,
    v[20] AS group_a_all_sg365, v[21] AS group_a_head_sg365, v[22] AS group_a_body_sg365,
    v[23] AS group_e_all, v[24] AS group_e_head, v[25] AS group_e_body,
    v[26] AS group_e_all_sg90, v[27] AS group_e_head_sg90, v[28] AS group_e_body_sg90,
    v[29] AS group_e_all_sg365, v[30] AS group_e_head_sg365, v[31] AS group_e_body_sg365,
    v[32] AS group_am_all, v[33] AS group_am_head, v[34] AS group_am_body,
    v[35] AS group_am_all_sg90, v[36] AS group_am_head_sg90, v[37] AS group_am_body_sg90,
    v[38] AS group_am_all_sg365, v[39] AS group_am_head_sg365, v[40] AS group_am_body_sg365
FROM gathered
