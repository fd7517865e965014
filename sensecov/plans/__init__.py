"""Jobs over a study folder: each public function takes (spark, folder) and returns a DataFrame."""
