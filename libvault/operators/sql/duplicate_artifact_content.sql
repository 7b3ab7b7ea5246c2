SELECT content_hash, count(*) AS n_objects, sum(size_bytes) AS total_bytes,
       sum(size_bytes) - arg_min(size_bytes, uri) AS reclaimable_bytes, list_sort(list(uri)) AS uris
FROM storage_objects WHERE content_hash IS NOT NULL GROUP BY content_hash HAVING count(*) >= 2
