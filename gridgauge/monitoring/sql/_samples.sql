labelled AS (
    SELECT metric_name, label_map, sample_value,
           epoch_us(ts) AS t, epoch_us(received_at) AS received,
           coalesce(array_to_string(list_transform(
               list_sort(map_entries(label_map)), lambda e: e.key || '=' || coalesce(e.value, '')
           ), ','), '') AS series,
           coalesce(
               nullif(label_map['container_label_com_docker_compose_service'], ''), 'desconocido'
           ) AS contenedor,
           regexp_full_match(contenedor, '(core|db|query|store|worker)(-[0-9]+)?') AS selected
    FROM container_samples
),
samples AS (
    SELECT metric_name, series, contenedor, selected, t, max(sample_value) AS v
    FROM labelled WHERE isfinite(sample_value) GROUP BY ALL
)
