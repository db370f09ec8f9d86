-- Each request with the stored samples of its recording that lie below its cap.
SELECT * FROM replay_requests JOIN recordings USING (record_name) JOIN (${annotate_samples}) USING (record_id)
WHERE max_samples = 0 OR sample_index < coalesce(max_samples, 36000)
