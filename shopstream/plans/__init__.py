"""End-to-end jobs over a folder of exports: each public function takes a
session and the folder and returns the result DataFrame."""
