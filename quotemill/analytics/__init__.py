"""Market analytics on the warehouse table. Input fact rows may contain duplicates and invalid values."""
