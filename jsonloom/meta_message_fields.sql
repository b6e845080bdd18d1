-- Metadata messages of ws.meta: raw text and the 25 fields parsed from it.
WITH raw AS (
  SELECT "partition", "offset", try(decode(value)) AS data
  FROM topic_records WHERE topic = 'ws.meta'),
judged AS (
  SELECT *, coalesce(json_type(CASE WHEN json_valid(data) THEN data END) = 'OBJECT', false) AS is_obj
  FROM raw),
objects AS (
  SELECT *, CASE WHEN is_obj THEN data END AS obj FROM judged)
SELECT "partition", "offset", data,
       json_extract_string(obj, '$."c_baah_source"') AS c_baah_source,
       json_extract_string(obj, '$."c_ay_source"') AS c_ay_source,
       json_extract_string(obj, '$."c_jbfymc_source"') AS c_jbfymc_source,
       json_extract_string(obj, '$."rowkey_source"') AS rowkey_source,
       json_extract_string(obj, '$."c_md5_source"') AS c_md5_source,
       json_extract_string(obj, '$."c_bt_source"') AS c_bt_source,
       json_extract_string(obj, '$."c_wslx_source"') AS c_wslx_source,
       json_extract_string(obj, '$."c_fycj_source"') AS c_fycj_source,
       json_extract_string(obj, '$."c_cprq_source"') AS c_cprq_source,
       json_extract_string(obj, '$."c_sf_source"') AS c_sf_source,
       json_extract_string(obj, '$."c_ajlxmc_source"') AS c_ajlxmc_source,
       json_extract_string(obj, '$."c_spcx_source"') AS c_spcx_source,
       json_extract_string(obj, '$."c_crc_source"') AS c_crc_source,
       json_extract_string(obj, '$."original_dt_source"') AS original_dt_source,
       json_extract_string(obj, '$."d_sarq_source"') AS d_sarq_source,
       json_extract_string(obj, '$."c_stm_source"') AS c_stm_source,
       json_extract_string(obj, '$."c_mc_source"') AS c_mc_source,
       json_extract_string(obj, '$."c_nr_source"') AS c_nr_source,
       json_extract_string(obj, '$."n_jbfy_source"') AS n_jbfy_source,
       json_extract_string(obj, '$."n_ajzlx_source"') AS n_ajzlx_source,
       json_extract_string(obj, '$."fbId_source"') AS fbId_source,
       json_extract_string(obj, '$."c_sfid_source"') AS c_sfid_source,
       json_extract_string(obj, '$."n_lb_source"') AS n_lb_source,
       json_extract_string(obj, '$."sensitive_word"') AS sensitive_word,
       CASE WHEN NOT is_obj THEN NULL
            WHEN json_type(obj, '$."data_state"') IN ('BIGINT', 'UBIGINT')
                 THEN coalesce(try_cast(json_extract(obj, '$."data_state"')::VARCHAR AS INTEGER), 0)
            WHEN json_type(obj, '$."data_state"') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(obj, '$."data_state"'), '[+-]?[0-9]+')
                 THEN coalesce(try_cast(json_extract_string(obj, '$."data_state"') AS INTEGER), 0)
            ELSE 0 END AS data_state
FROM objects
