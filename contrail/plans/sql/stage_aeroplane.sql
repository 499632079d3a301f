SELECT airplane_id, airplane_model, manufacturer, _loaded_at FROM aeroplane_feed
