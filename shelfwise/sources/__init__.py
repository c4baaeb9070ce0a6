"""Reading landed feeds, CSV drops and layer tables; writing and publishing outputs."""
