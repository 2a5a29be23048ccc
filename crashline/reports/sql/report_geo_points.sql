SELECT latitude, longitude, location FROM ${build_incidents}
